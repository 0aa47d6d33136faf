"""A suite of randomness tests for short tokens, each tested against its inferred encoding.

Each test score is approximately standard normal for a uniformly random token, so the sum of squared scores (the
combined test statistic, ``departure``) is approximately chi-squared. Failing to reject randomness is weak evidence,
however, because short tokens often pass by chance. The null hypothesis is therefore that the token is ordinary text,
whose statistic grows with length. A token's p-value is the probability that text of the same length has a statistic
no larger than the observed one. A small p-value is evidence of a secret.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Minimum noncentrality per character for ordinary text, such as identifiers and paths. Such text uses only a small
# part of a large alphabet; its structure is harder to detect in a small alphabet such as hex.
_TEXT_DEVIATION = 0.8
_SMALL_ALPHABET_DEVIATION = 0.6
# A token is considered non-random, regardless of length, if its statistic's upper-tail probability is below this.
_PATTERN_SIGNIFICANCE_LEVEL = 1e-4
# Cap on the effective token length. The evidence is conclusive by then, and the cap keeps the CDF series short.
_DECISIVE_LENGTH = 256


@dataclass(frozen=True)
class Encoding:
    """An alphabet, defined by its character classes in value order."""

    name: str
    classes: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)


# Common encodings for secret keys, in ascending order of alphabet size.
ENCODINGS = (
    Encoding("hex", (digits, "abcdef")),
    Encoding("hex", (digits, "ABCDEF")),
    Encoding("base32", (ascii_uppercase, "234567")),
    Encoding("base36", (digits, ascii_lowercase)),
    Encoding("base36", (digits, ascii_uppercase)),
    Encoding("letters", (ascii_uppercase, ascii_lowercase)),
    Encoding("base62", (ascii_uppercase, ascii_lowercase, digits)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    Encoding("base64url", (ascii_uppercase, ascii_lowercase, digits + "-_")),
)


@dataclass(frozen=True)
class RandomnessTestResults:
    """Randomness test statistics for a single token.

    Attributes:
        symbols: Standardised Pearson's chi-squared statistic for the uniformity of character frequencies.
        classes: Pearson's chi-squared statistic over character classes, which has more power for short tokens.
        runs: Standardised number of runs in the lower and upper halves of the alphabet.
        serial: Standardised serial correlation between adjacent character values.
    """

    encoding: Encoding
    length: int
    symbols: float
    classes: float
    runs: float
    serial: float

    @property
    def departure(self) -> float:
        return self.symbols**2 + self.classes + self.runs**2 + self.serial**2

    @property
    def freedom(self) -> int:
        """The degrees of freedom of the combined statistic, equal to its mean for random tokens."""
        return len(self.encoding.classes) + 2

    @property
    def p_value(self) -> float:
        """The probability that ordinary text of this length looks at least as random; 1 if the token is non-random."""
        if (
            1 - chi_squared_cdf(self.departure, self.freedom)
            < _PATTERN_SIGNIFICANCE_LEVEL
        ):
            return 1.0
        deviation_per_char = (
            _TEXT_DEVIATION
            if len(self.encoding.alphabet) > 36
            else _SMALL_ALPHABET_DEVIATION
        )
        return chi_squared_cdf(
            self.departure,
            self.freedom,
            deviation_per_char * min(self.length, _DECISIVE_LENGTH),
        )


def infer_encoding(token: str) -> Encoding | None:
    """Return the smallest encoding in ``ENCODINGS`` that covers every character of the token, or None."""
    token_chars = set(token)
    return next(
        (encoding for encoding in ENCODINGS if token_chars.issubset(encoding.alphabet)),
        None,
    )


def run_randomness_tests(token: str, encoding: Encoding) -> RandomnessTestResults:
    """Run all randomness tests on a token, which must have at least two characters."""
    length, base = len(token), len(encoding.alphabet)
    counts = Counter(token)
    symbol_chi2 = base / length * sum(count**2 for count in counts.values()) - length
    class_squared_error = sum(
        (sum(counts[char] for char in char_class) - length * len(char_class) / base)
        ** 2
        * base
        / len(char_class)
        for char_class in encoding.classes
    )
    std_dev = math.sqrt((base**2 - 1) / 12)
    z_scores = {
        char: (encoding.alphabet.index(char) - (base - 1) / 2) / std_dev
        for char in counts
    }
    products = [z_scores[first] * z_scores[second] for first, second in pairwise(token)]
    # Every alphabet has an even size, so a random token switches halves at each step with probability 0.5.
    sign_changes = sum(product < 0 for product in products)
    return RandomnessTestResults(
        encoding,
        length,
        symbols=(symbol_chi2 - (base - 1))
        / math.sqrt(2 * (base - 1) * (1 - 1 / length)),
        classes=class_squared_error / length,
        runs=(2 * sign_changes - (length - 1)) / math.sqrt(length - 1),
        serial=sum(products) / math.sqrt(length - 1),
    )


def chi_squared_cdf(
    x: float, degrees_of_freedom: int, noncentrality: float = 0.0
) -> float:
    """Evaluate the chi-squared CDF. The noncentral case is computed as a Poisson mixture of central CDFs."""
    half_x, poisson_mean = x / 2, noncentrality / 2
    if half_x <= 0 or half_x > 10 * (degrees_of_freedom + poisson_mean) + 50:
        return float(half_x > 0)
    # The central CDF is a series that loses its leading term for every two additional degrees of freedom. The k-th
    # term is therefore weighted by the Poisson CDF at k.
    total = 0.0
    poisson_pmf = math.exp(-poisson_mean)
    poisson_cdf = 0.0
    for k in range(int(half_x + 10 * math.sqrt(half_x) + poisson_mean) + 20):
        poisson_cdf += poisson_pmf
        poisson_pmf *= poisson_mean / (k + 1)
        exponent = degrees_of_freedom / 2 + k
        total += poisson_cdf * math.exp(
            exponent * math.log(half_x) - half_x - math.lgamma(exponent + 1)
        )
    return min(total, 1.0)

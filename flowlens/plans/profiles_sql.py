"""The exact profiling queries in DuckDB SQL."""

from flowlens.plans.cleaning_sql import CLEAN_FLOWS, TRAINING_FLOWS, BINARY_LABEL
from flowlens.schema import VOLUME_FEATURES

_VOLUMES = ", ".join(VOLUME_FEATURES)
_SHARE = "count(*) AS flow_count, 100 * count(*) / sum(count(*)) OVER () AS percent"
_BOX_STAT_COLUMNS = ("q1", "median", "q3", "lower_whisker", "upper_whisker")
_BOX_STATS_BASE_SQL = f"""
    WITH cells AS (
        SELECT unnest({list(VOLUME_FEATURES)}) AS feature, unnest([{_VOLUMES}])::DOUBLE AS x FROM {CLEAN_FLOWS}
    ), quartiles AS (
        SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
            stddev_samp(x) AS deviation
        FROM cells GROUP BY feature
    ), placed AS (
        SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM cells JOIN quartiles USING (feature))
    SELECT feature, q1, median, q3, deviation, count(*) AS value_count,
        min(x) FILTER (WHERE inside) AS lower_whisker, max(x) FILTER (WHERE inside) AS upper_whisker,
        count(*) FILTER (WHERE NOT inside) AS outliers
    FROM placed GROUP BY ALL"""

CLASS_COUNTS_SQL = f"SELECT label, {_SHARE} FROM labelled_flows GROUP BY label"
RELABELLED_CLASS_COUNTS_SQL = (
    f"SELECT {BINARY_LABEL} AS label, {_SHARE} FROM labelled_flows GROUP BY 1"
)
BINARY_CLASS_COUNTS_SQL = (
    f"SELECT {BINARY_LABEL} AS label, {_SHARE} FROM {TRAINING_FLOWS} GROUP BY 1"
)
APPLICATION_COUNTS_SQL = (
    f"SELECT application_name, {_SHARE} FROM {CLEAN_FLOWS} GROUP BY application_name"
)
PREVIEW_FLOWS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY first_seen_ms, flow_id))::INT AS position,
        flow_id, first_seen_ms, application_name, {_VOLUMES}
    FROM {CLEAN_FLOWS} ORDER BY 1 LIMIT 1000"""
BOX_STATS_SQL = f"SELECT feature, value_count, {', '.join(_BOX_STAT_COLUMNS)}, outliers FROM ({_BOX_STATS_BASE_SQL})"
BOX_STATS_SCALED_SQL = f"""
    SELECT feature || '_scaled' AS feature, value_count,
        {", ".join(f"CASE WHEN deviation > 0 THEN {name} / deviation ELSE 0 END AS {name}" for name in _BOX_STAT_COLUMNS)},
        outliers
    FROM ({_BOX_STATS_BASE_SQL})"""

"""Models and transformers fitted to flow data: scalers, principal components, trees and mixture models."""

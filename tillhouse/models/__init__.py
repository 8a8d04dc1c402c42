"""Models trained on warehouse data: sales forecast, return risk, repurchase propensity, segments and recommendations."""

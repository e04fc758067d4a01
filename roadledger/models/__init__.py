"""Statistical and machine learning models of accident location, timing and severity."""

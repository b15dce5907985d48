"""Per-symbol reconstruction models: windows, scaling, fitting, storage, scoring and thresholds."""

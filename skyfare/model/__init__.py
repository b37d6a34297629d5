"""The fare model: split, folds, preprocessing estimators, forest, tuning, scoring."""

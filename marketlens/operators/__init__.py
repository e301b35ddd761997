"""DataFrame operators: columns, profiles, categories, splits, KNN imputation, models, PCA."""

"""Feature engineering, imputation, selection and explainability."""

"""Late-delivery prediction: features, data splits, training, attribution, selection and scoring."""

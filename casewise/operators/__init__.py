"""DataFrame -> DataFrame operators: cleaning, quality, Gold, reports, exploration, features,
sampling, models, evaluation and decision rules."""

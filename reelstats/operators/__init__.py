"""DataFrame-to-DataFrame operators: cleanup, features, sampling, splits,
effects models, selection, penalty sweeps, profiles and merges."""

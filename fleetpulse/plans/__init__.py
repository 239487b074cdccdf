"""The models: facts, features, scores, reports, checks, loads and clustering, as DataFrame plans."""

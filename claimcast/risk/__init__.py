"""The claim risk model: preprocessing, boosted trees, tuning, scoring and evaluation."""

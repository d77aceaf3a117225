"""Transformation logic: DataFrame-to-DataFrame functions that do not read sources or publish outputs."""

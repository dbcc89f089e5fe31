"""The weekly run, the dated report bundle, the ageing history and the staged invoice table."""

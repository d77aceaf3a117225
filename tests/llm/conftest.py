from hypothesis import settings

# Disable deadlines because the first call may load a library or vocabulary. Derandomize for reproducible runs.
settings.register_profile("corpus", deadline=None, derandomize=True)
settings.load_profile("corpus")

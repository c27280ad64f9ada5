"""Models trained on meter data. Each job saves its fitted model under the lake's ``models``."""

"""Domain-free DataFrame operators composed by the analyses in ``plans``."""

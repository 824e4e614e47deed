"""The corpus operators use the session of the whole test suite."""

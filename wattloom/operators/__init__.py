"""Domain-agnostic DataFrame operators that avoid shuffling an entire group into a single task."""

"""Generic DataFrame operators, independent of the playlist model."""

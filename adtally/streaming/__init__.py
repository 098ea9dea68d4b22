"""The streaming reporting job, its clocks and its sinks."""

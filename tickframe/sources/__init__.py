"""Readers, decoders and writers for the formats that the jobs exchange."""

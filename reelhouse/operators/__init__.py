"""Generic DataFrame operators with no dependency on the titles data model."""

"""Generic DataFrame operators that Spark lacks, with no weather- or plant-specific logic."""

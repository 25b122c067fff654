"""Tests of the library. ``TEST_DATA_DIR`` names the folder of the sample warehouses."""

"""Test suite. TEST_DATA_DIR must point to the directory that contains the sample exports."""

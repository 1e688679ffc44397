"""Daily pipeline steps. Each writes its tables to a warehouse and returns its main result."""

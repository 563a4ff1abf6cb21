"""Reading tables and CSV text, and writing CSV and JSON Lines exports."""

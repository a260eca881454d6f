"""Column expressions and business constants shared by the reports."""

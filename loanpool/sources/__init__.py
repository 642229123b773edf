"""Reading the loan book and writing results."""

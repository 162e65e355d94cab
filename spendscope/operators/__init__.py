"""spendscope package."""

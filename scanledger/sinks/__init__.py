"""Table storage, load strategies and exports."""

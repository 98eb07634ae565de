"""Readers for landed data, and readers and writers for warehouse tables and external databases."""

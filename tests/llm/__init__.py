"""Tests for the corpus operators. All texts that these tests build are synthetic."""

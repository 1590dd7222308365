"""Tests for the corpus operators. All texts, hosts and labels are synthetic."""

"""Tests for the corpus operators. All texts, addresses and archives are synthetic."""

"""Business operators: pure DataFrame -> DataFrame functions over the planning tables."""

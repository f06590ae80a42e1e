"""Study stages as DataFrame -> DataFrame functions over raw tables."""

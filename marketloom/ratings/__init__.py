"""Product ratings: preparation, exploration reports, popularity rankings and personalised recommendations."""

"""DataFrame operators: baskets, mining, containment, summaries, profiles and extraction."""

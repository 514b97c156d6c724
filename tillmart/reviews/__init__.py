"""Product review analytics: sentiment, topics, summaries and quality scores."""

"""Models trained on past posts: expected engagement and sentiment, creator segments, tags, topics."""

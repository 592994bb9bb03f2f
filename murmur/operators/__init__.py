"""Analytics over the topic, the landed table and the scored table."""

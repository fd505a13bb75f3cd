"""Format conversation turns as chat-templated training text with a loss mask."""

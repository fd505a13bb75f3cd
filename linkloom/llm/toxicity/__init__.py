"""A toxicity classifier trained to be invariant to the identity group that a text mentions."""

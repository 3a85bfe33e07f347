"""operators of deckhand."""

"""streaming of deckhand."""

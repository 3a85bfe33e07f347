"""sources of deckhand."""

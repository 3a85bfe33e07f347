"""functions of deckhand."""

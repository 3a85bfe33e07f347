"""plans of deckhand."""

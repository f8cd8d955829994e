"""Jobs over the hero-sheet and invoice-line tables, built from the operators."""

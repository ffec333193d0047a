"""Composed analyses: snapshots, panels, measures and labels for a metro, for many
metros at once, or for the whole country as one region."""

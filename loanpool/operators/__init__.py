"""DataFrame-to-DataFrame building blocks: universes, summaries, joins and rules."""

"""DataFrame -> DataFrame operators for variants, gene models and cohorts."""

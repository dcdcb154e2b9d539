"""Market prices: the translation dictionary, product tables, price series and audits."""

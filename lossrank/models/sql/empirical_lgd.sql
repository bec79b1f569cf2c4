SELECT n_defaults, lgd, n_defaults = 0 AS used_fallback FROM portfolio

"""DataFrame-to-DataFrame operators of the pricing run, each a lazy Spark transformation."""

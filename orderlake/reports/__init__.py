"""Reports over the star schema: sales, products, customers and pipeline health."""

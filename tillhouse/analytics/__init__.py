"""Reports on categories, products, buyers and baskets.

Rows are always aggregated before window functions are applied, so window partition size is bounded by the
number of dates rather than by the sales volume of any one buyer, product or category.
"""

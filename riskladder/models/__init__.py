"""Training, tuning and explanation of five-class models.

Logistic models are fitted with Spark MLlib. MLlib has no multi-class boosting and doesn't expose the in-bag rows of
a forest's trees, so boosted trees and random forests are trained with custom Spark aggregations (see ``growth``).
"""

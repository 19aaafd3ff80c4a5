"""Collaborative filtering: similarity measures, k-NN models, matrix factorisation and evaluation.

User-based and item-based k-NN share one implementation. *Entity* is the side of the rating matrix being compared
(the user in a user-based model), and *counterpart* is the other side (the product in that model).
"""

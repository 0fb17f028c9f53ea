"""Learning algorithms. Every fit is distributed and uses its full training set.

Linear and generative models are fitted from aggregated sums, so all datasets, folds and hyperparameter settings
share each pass over the data. Trees, support-vector machines and neural networks are fitted concurrently with MLlib.
"""

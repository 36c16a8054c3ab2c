"""Linear, lasso, polynomial and Tweedie regression, with many models sharing each pass over the data."""

"""DataFrame operators of the sales dashboard and modelling jobs."""

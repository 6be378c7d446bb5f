"""Train, score and evaluate regression networks without collecting rows to the driver."""

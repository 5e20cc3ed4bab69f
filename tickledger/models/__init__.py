"""Short-term prediction and descriptive market models with distributed training."""

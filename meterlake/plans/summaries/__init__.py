"""Total, peak and minimum (pit) usage at time granularities other than daily."""

"""Reports over the integration bucket listing."""

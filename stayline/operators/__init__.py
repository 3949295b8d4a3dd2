"""DataFrame-to-DataFrame transformations. Storage paths, reads and writes are handled by `stayline.plans`."""

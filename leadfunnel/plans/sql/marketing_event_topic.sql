-- marketing_event_topic: DuckDB statement of the same result, used to test the Spark job.
WITH
{{attributes}}
SELECT activity_id, webpage_url, CASE WHEN webpage_url IS NULL THEN NULL
      WHEN (contains(webpage_url, 'blog')) THEN 'Blog'
      WHEN (contains(webpage_url, '_wp_')) THEN 'White Paper'
      WHEN (contains(webpage_url, '_fs_')) THEN 'Fact Sheet'
      WHEN (contains(webpage_url, '/products/') OR contains(webpage_url, '/productos/') OR contains(webpage_url, '/produkte/') OR contains(webpage_url, '/producten/')) THEN 'Products'
      WHEN (contains(webpage_url, '/e-commerce') OR contains(webpage_url, '/comercio-electronico/') OR contains(webpage_url, '/solucion/') OR contains(webpage_url, '/solutions/') OR contains(webpage_url, '/oplossingen/') OR contains(webpage_url, '/loesung/')) THEN 'E-commerce/Solutions'
      WHEN (contains(webpage_url, 'resources') OR contains(webpage_url, 'recursos') OR contains(webpage_url, 'ressourcen')) THEN 'Resources'
      WHEN webpage_url IN ('/', '/nl/', '/de/', '/es/') THEN 'Homepage'
      WHEN (contains(webpage_url, 'events')) THEN 'Events'
      WHEN (contains(webpage_url, '/jobs/') OR contains(webpage_url, '/careers/')) THEN 'Recruitment'
      WHEN (contains(webpage_url, '_webinar')) THEN 'Webinar'
      WHEN (contains(webpage_url, '/industries/') OR contains(webpage_url, '/industria/') OR contains(webpage_url, '/industrie/')) THEN 'Industries'
      WHEN (contains(webpage_url, '/customers/') OR contains(webpage_url, '/kunden/') OR contains(webpage_url, '/klanten/') OR contains(webpage_url, '/clientes/')) THEN 'Customers'
      WHEN (contains(webpage_url, '_ty_')) THEN 'Thank you Page'
      WHEN (contains(webpage_url, 'demo')) THEN 'Demo'
      ELSE 'Other' END AS topic FROM attrs
